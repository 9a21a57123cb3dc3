"""Training, calibrating, saving, applying and explaining boosted risk models."""
