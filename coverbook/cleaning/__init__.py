"""Process the offices' flat daily CSV drops into cleaned files and warehouse tables."""
