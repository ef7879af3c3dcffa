"""Return-risk analytics for marketplace orders, built on PySpark.

An order sent back to its seller is a "return to origin" (RTO). The jobs in
:mod:`returnrisk.plans` load order exports, label and profile them, train classifiers and score new
orders; the other packages provide the DataFrame functions those jobs use.
"""

__version__ = "0.1.0"
