"""Models trained on delay history and actual stop records."""
