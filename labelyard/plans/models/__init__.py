"""Small MLlib models trained on the annotations."""
