"""Reading and writing the comment export, the topic and the scored store."""
