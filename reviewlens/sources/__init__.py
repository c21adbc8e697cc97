"""Readers: named Parquet tables (``tables``), raw headed review lines
(``review_lines``), review TSV files (``tsv``) and raw photo lines (``photos``)."""
