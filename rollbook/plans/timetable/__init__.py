"""Expand recurring activities into lessons, map them to the lesson grid and detect clashes."""
