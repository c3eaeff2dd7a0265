"""Read the lender's exports and write tables on any file system accessible to Spark."""
