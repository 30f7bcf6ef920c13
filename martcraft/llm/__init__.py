"""Operators that prepare text, web pages, chats and vectors as training data."""
