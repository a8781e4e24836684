"""Customer ids, tenure and reports. A customer is identified by name and branch."""
