"""Jobs that build and maintain a datamart. Each layer is built from the previous layer's stored output."""
