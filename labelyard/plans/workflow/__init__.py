"""The progress of annotation jobs through review."""
