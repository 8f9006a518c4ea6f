import re


def _root(data_dir):
    return f"{data_dir}/sf0.01"


def _sentences(text, term):
    parts = re.split(r"(?<=[.!?])(?=\s)", text)
    kept = [p.strip() for p in parts if p.strip() and term.lower() in p.strip().lower()]
    return kept


def test_list_files(spark, data_dir):
    from quarry.sources.files import list_files

    got = list_files(spark, f"{data_dir}/sf0.001", "*.parquet").collect()
    assert any(r.path.endswith("hospital_stays.parquet") for r in got) and all(r.length > 0 for r in got)
