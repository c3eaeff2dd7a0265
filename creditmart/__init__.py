"""Label and feature stores for credit-default modelling, built with Spark."""
