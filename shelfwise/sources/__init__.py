"""Readers: the raw dump (as a line table or text files) and the stored catalog."""
