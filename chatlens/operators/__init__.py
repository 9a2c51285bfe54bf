"""DataFrame-to-DataFrame operators over the chat tables and logs."""
