"""Back-office jobs: file imports, data quality checks and predictions."""
