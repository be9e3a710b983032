"""Jobs that prepare text, vector and page corpora for training language models."""
