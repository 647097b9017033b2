"""Order-fulfillment and customer-sentiment analytics on Spark."""

__version__ = "0.1.0"
