"""loanlake: credit-risk data jobs on Spark.

Reads consumer-loan tables, reduces monthly extracts to a current book,
profiles and validates it, derives a default label and model features,
splits and trains a class-balanced random forest, scores loans, evaluates
outside scores and computes expected loss, all as DataFrame jobs.
"""

__version__ = "0.1.0"
