"""Tests for the corpus operators. All texts, chats and credentials in them are synthetic."""
