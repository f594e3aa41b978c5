"""Runnable jobs of (spark, data_dir) and the expected-result SQL beside them."""
