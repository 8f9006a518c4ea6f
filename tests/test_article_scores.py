import glob

import numpy as np

from quarry.plans.article_scores import score_articles
from quarry.plans.text_models import TextModel


def counting_model(folder, answer):
    """A loader whose model notes every text that it sees."""

    def load():
        import os
        import uuid

        def run(texts):
            with open(os.path.join(folder, uuid.uuid4().hex), "w") as seen:
                seen.write("\n".join(map(str, texts)))
            return answer(texts)

        return run

    return load


def seen_by(folder):
    return sorted(line for path in glob.glob(f"{folder}/*") for line in open(path).read().split("\n"))


def test_models_see_each_text_once_and_equal_texts_score_equally(spark, tmp_path):
    for name in ("sentiment", "summary", "one", "other"):
        (tmp_path / name).mkdir()
    sentiment = TextModel("length", ("long", "short"), counting_model(str(tmp_path / "sentiment"), lambda t: np.asarray([[len(str(x)) / 9.0, 1.0] for x in t], np.float32)))
    summarise = counting_model(str(tmp_path / "summary"), lambda texts: np.asarray([str(t).split(". ")[0] for t in texts], object))
    texts = ["KALO rises. Others fall.", "KALO rises. Others fall.", "Nothing here", None, " ", "kalo rises"]
    rows = [(f"link{i}", "title", None, "journal", text) for i, text in enumerate(texts)]
    articles = spark.createDataFrame(rows, "link string, title string, type string, journal string, abstracts string")
    found = {r.link: r for r in score_articles(articles, sentiment, summarise, str(tmp_path / "one")).collect()}
    assert len(found) == len(texts)
    assert found["link0"].group_sentences == "KALO rises." and found["link0"].summary == "KALO rises"
    assert found["link0"][4:] == found["link1"][4:] and found["link0"].abstract_score > found["link0"].summary_score
    assert (found["link2"].group_sentences, found["link2"].group_score) == (None, None) and found["link2"].abstract_score == found["link2"].summary_score
    assert found["link3"][4:] == (None,) * 6 and found["link4"].abstract_score is None
    assert seen_by(tmp_path / "summary") == sorted(set(filter(None, texts)))
    assert seen_by(tmp_path / "sentiment") == sorted({"KALO rises. Others fall.", "KALO rises.", "KALO rises", "Nothing here", "kalo rises"})

    other = {r.link: r for r in score_articles(articles, sentiment, summarise, str(tmp_path / "other"), term="OTHERS").collect()}
    assert other["link0"].group_sentences == "Others fall." and other["link5"].group_score is None
    assert all(other[k].abstract_score == found[k].abstract_score for k in found)
