"""Analyses beyond the marts: geographic equity, maps, trends, backlog and repeat requests."""
