"""Jobs that prepare training data for language models from documents, web
pages, conversations and embeddings.  Nothing else in the library uses them."""
