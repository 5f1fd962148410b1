"""Reading landing folders: the file listing, header lines and header-bound CSV reads."""
