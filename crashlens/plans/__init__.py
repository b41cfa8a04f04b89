"""Query plans: each query is a function of DataFrames returning a lazy
DataFrame, plus a job function of (spark, data_dir) that reads the tables it
needs from a dataset folder."""
