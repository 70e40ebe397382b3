"""Column expressions: pose keys (``poses``) and analysis-line fields (``fields``)."""
