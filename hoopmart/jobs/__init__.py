"""Job entry points that read and write a warehouse. Each is safe to interrupt and rerun."""
