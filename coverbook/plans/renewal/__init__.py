"""Policy renewal chains and the reports built on them."""
