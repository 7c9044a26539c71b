"""The corrected label table and the reports derived from it."""
