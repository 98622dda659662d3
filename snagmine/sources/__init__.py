"""Readers and writers for tracker dumps, exports, word lists and stored tables."""
