"""cardledger: a Spark-native card-fraud warehouse.

The package ingests daily file drops (transaction CSV files, terminal and passport
blacklist workbooks) and change logs of the bank's operational card, account and
holder tables, keeps type-2 dimension history with deletions, and reports
transactions that look fraudulent.

Layout:

* ``functions``  - column expressions (amount parsing, change time, full name, ...)
* ``sources``    - readers for the drops, workbooks, CSV files and JDBC tables
* ``operators``  - DataFrame -> DataFrame building blocks (source state, history,
                   as-of joins, per-card sequences, fraud rules)
* ``plans``      - whole jobs: the rebuild from change logs, the incremental daily
                   load and report, and the named queries
* ``streaming``  - the file-drop stream that drives the daily load
"""

__version__ = "0.1.0"
