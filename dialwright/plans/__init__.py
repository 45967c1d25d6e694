"""Sales business logic, implemented as DataFrame transformations."""
