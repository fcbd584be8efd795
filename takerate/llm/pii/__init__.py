"""PII detection with a weakly supervised classifier trained on votes from noisy labelers."""
