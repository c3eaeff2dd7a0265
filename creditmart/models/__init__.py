"""Loan default models built on the feature and label stores. Trained with Spark ML and scored entirely in the JVM."""
