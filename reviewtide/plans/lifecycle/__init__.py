"""The review lifecycle: publishing, training, scoring and the reporting view."""
