"""Delay-risk and effort models: fitting, scoring, saving and loading."""
