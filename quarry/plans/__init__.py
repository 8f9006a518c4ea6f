"""Domain jobs built from the operators: sensors, channel statistics, claims, epidemic panels,
articles, models, scores, episodes, prices and table profiles. Functions named ``run_*`` take a
session and a folder of ``<table>.parquet`` inputs; the others take DataFrames."""
