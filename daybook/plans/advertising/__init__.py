"""Reports and jobs over advertising statistics."""
