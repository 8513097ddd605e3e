"""The load pipeline and the analyses, composed from ``reelmetrics.operators``."""
