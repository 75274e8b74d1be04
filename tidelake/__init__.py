"""tidelake: contract-driven cleansing, modelling and reporting for a layered data lake, on Spark.

Daily landing files are typed and validated against declarative contracts, rejected rows are
quarantined with all their reasons, valid rows are modelled into a star schema, and quality,
fault-detection and logistics reports run as ordinary DataFrame plans.
"""

__version__ = "0.1.0"
