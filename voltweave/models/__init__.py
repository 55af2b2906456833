"""Statistical models of node behaviour, fitted and applied with Spark."""
