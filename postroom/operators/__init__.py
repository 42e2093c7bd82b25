"""DataFrame transformations that process all mailboxes and requests at once."""
