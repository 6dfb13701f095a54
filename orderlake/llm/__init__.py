"""Operators that turn a corpus of documents, pages, chats and vectors into training data."""
