"""Operations for preparing language-model training data.

Each module holds one operator that takes DataFrames and returns a DataFrame;
``queries`` applies them to the tables of a folder. Python code runs inside
Spark tasks on Arrow batches; ``tables.arrow_map`` sends this package to executors.
"""
