"""Readers and writers for FASTA, MEME, BED and TSV files, and for stored tables."""
