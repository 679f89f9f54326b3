"""vitalspark: a Spark-native heart-disease classification and monitoring engine.

Prepare and profile multi-site exam tables, learn preprocessing from training
rows only, train and compare classifiers on reproducible stratified splits,
score requests with an audit log, and monitor drift and accuracy over time.
"""

__version__ = "0.1.0"
