"""Business analytics on charges, clinics, doctors and patients, based on the latest extracts."""
