"""Reading landed feeds and writing/reading the analytics mart."""
