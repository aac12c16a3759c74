"""Entity resolution: matching registrations that belong to the same person."""
