"""quarry: Spark-native data preparation and analysis for sensor, claims, epidemic and article data.

Every operator is a plain function from DataFrames to a DataFrame, so jobs compose with
``DataFrame.transform`` and stay lazy until a sink or an action runs them. Sub-packages:

- ``quarry.sources``: table, CSV and file readers and writers, page fetching.
- ``quarry.functions``: column expressions (time texts, packed dates, text cleanup, arrays).
- ``quarry.operators``: reusable operators (as-of join, exact quantiles, histograms, HTML extraction, ...).
- ``quarry.plans``: the domain jobs built from them (sensors, claims, epidemic, articles, models, ...).
- ``quarry.streaming``: incremental versions of some jobs on Structured Streaming.
"""

__version__ = "0.1.0"
