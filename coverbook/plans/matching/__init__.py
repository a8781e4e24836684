"""Entity resolution for vehicles and customers, beyond the matching done by the append steps."""
