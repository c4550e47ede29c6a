"""Readers: message archives, raw feeds (batch and streaming) and word lists."""
