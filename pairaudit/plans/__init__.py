"""Whole-audit plans and the named jobs built on them."""
