"""Jobs that process the raw text of archived export files."""
