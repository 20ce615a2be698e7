"""Access audit that identifies users who looked up the customer records of senior staff."""
