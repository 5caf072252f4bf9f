"""DataFrame -> DataFrame transforms: cleaning, registrations, sessions, matches and reports."""
