"""Text extraction, labelling and chunking for staged documents."""
