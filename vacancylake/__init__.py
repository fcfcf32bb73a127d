"""Job-market analytics on Spark: load vacancies, maintain a consistent store, and measure skill demand and salaries."""

__version__ = "0.1.0"
