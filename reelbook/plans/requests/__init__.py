"""Jobs that parse and route requested URLs and expand them into collection entries."""
