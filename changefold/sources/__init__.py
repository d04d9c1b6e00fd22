"""Change-log readers and writers, replica storage and the shared work folder."""
