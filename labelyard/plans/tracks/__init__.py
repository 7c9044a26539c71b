"""Keyframes, frames and filled tracks."""
