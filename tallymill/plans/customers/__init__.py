"""Jobs that join and reconcile order lines with the customer master."""
