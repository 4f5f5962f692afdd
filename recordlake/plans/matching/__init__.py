"""Entity resolution: find and merge customers registered under multiple keys."""
