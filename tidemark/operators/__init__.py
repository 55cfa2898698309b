"""DataFrame -> DataFrame operators over clicks, payments, actions and text."""
