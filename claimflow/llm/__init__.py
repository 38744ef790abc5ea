"""Preparing training corpora: cleaning, deduplicating, scanning, packing and sharding text."""
