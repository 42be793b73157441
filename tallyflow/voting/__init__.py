"""Voting: one permanent voter per verified person, and one vote per voter and election."""
