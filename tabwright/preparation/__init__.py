"""Preprocessing steps, and the recipes that chain them to build model features."""
