"""Find fraudulent bank accounts in transaction data with Apache Spark."""

__version__ = "0.1.0"
