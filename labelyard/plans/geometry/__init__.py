"""Jobs that read the coordinates of shapes and keyframes."""
